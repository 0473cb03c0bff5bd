"""Composed pipelines (trusted, refined, KPI reports) and the runnable jobs."""
