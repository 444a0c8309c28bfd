"""ecoscope: Spark jobs over the data a package-ecosystem test service produces.

The library reads registry exports, test configurations, test runs with their
logs, resource telemetry, cache-store manifests and CI build exports, and turns
them into work lists, classified results, retry decisions, audits and reports.
Every job is a composition of DataFrame operations; see README.md for the map.
"""

__all__ = ["session", "sources", "functions", "operators", "plans", "streaming"]
