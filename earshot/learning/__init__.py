"""Machine learning on listening data: track similarity, clustering, imputation and preferences.

Predictive models provide an ``evaluate`` function that scores their held-out predictions against
a simple baseline.
"""
