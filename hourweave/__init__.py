"""hourweave: Spark-native analytics for urban mobility and parking demand.

The library turns raw subway, road-traffic, bus, shared-bike, car-park and
weather tables into clean hourly tables, builds demand profiles by day type,
event and weather, estimates free parking capacity, ranks the signals that
best stand in for unmeasured demand and exports hourly weights.  Every job is
a DataFrame plan over whole tables, so one run covers any number of sites.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
