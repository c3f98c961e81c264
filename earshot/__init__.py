"""Earshot: a music listening warehouse on Spark.

Saved API pages are flattened and landed as raw JSON, typed and deduplicated, enriched with audio
features, and rolled up into marts, history tables, dashboard panels and ML models.
"""

__version__ = "0.1.0"
