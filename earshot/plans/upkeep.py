"""Warehouse maintenance jobs: data quality checks, quarantine and compaction."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame

from earshot.operators import quality, staging
from earshot.parallel import map_concurrently
from earshot.sources.warehouse import Warehouse

_PAYLOADS = {"raw_plays": staging.PLAY_PAYLOAD, "raw_features": staging.FEATURE_PAYLOAD}


class BadRawValue(ValueError):
    """A raw payload contains a value that cannot be cast to its field's type."""


def check_quality(
    warehouse: Warehouse,
    staged_tables: Mapping[str, DataFrame],
    run_id: str | None = None,
) -> DataFrame:
    """Write data quality check results to ``quality_report``. Failed checks never raise."""
    return warehouse["quality_report"].replace(
        quality.quality_report(staged_tables), run_id
    )


def quarantine(
    warehouse: Warehouse, raw_tables: Mapping[str, DataFrame], strict: bool = False
) -> dict[str, DataFrame]:
    """Copy rows that fail strict type validation to ``quarantined_<table>``, with the reasons.

    If ``strict``, any invalid row fails the job, but only after the write, so it can be inspected.
    """

    def quarantine_bad_rows(name: str) -> DataFrame:
        return warehouse[f"quarantined_{name}"].replace(
            _PAYLOADS[name].bad_rows(raw_tables[name])
        )

    quarantined = map_concurrently(warehouse.spark, raw_tables, quarantine_bad_rows)
    if strict:
        for name, df in quarantined.items():
            if example := df.select("reasons").first():
                raise BadRawValue(
                    f"see quarantined_{name}, for example {example.reasons}"
                )
    return quarantined


def compact_raw_plays(warehouse: Warehouse, raw_plays: DataFrame) -> DataFrame:
    """Overwrite ``compacted_raw_plays`` with the latest record for each play, partitioned by date.

    The raw log is not modified. Rebalancing writes one file per small partition and splits large
    ones.
    """
    deduplicated = staging.deduplicate_raw_plays(raw_plays).hint(
        "rebalance", "play_date"
    )
    return warehouse["compacted_raw_plays"].replace(
        deduplicated, partition_by=["play_date"]
    )
