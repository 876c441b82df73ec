"""Multi-step pipelines that build, maintain and publish a stored warehouse."""
