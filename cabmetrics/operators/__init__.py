"""DataFrame -> DataFrame operators of the cleaning and KPI rules."""
