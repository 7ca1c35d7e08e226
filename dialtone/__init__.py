"""dialtone: behavioural feature engineering and risk scoring over communication logs.

The library turns call, SMS and web/app usage logs into one wide row of
features per subscriber, then cross-validates, blends and applies
classifiers to rank subscribers by risk.  Every step is a Spark
DataFrame transformation, so the same code runs on a laptop and on a
cluster.
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]
