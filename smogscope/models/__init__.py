"""MLlib models of the pollution source: forest, boosted trees, their vote,
evaluation, persistence and scoring."""
