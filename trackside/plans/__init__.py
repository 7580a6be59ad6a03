"""Query plans: models, reports, checks, ingestion, model build and the risk model."""
