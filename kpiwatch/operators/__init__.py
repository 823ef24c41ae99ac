"""DataFrame -> DataFrame operators of the KPI anomaly jobs."""
