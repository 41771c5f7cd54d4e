"""meterlens: Spark jobs for smart-meter network feeds.

Raw registry, route and communication-statistics lines are selected by their exact file
layout, cleaned of reloaded copies, split and validated, and turned into typed tables,
reject logs, network metrics and timestamped reports. Every step is a DataFrame
transformation over Spark built-ins, so the same code runs on a laptop or a cluster.
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]
