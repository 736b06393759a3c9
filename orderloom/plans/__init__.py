"""Multi-step pipelines that read and write folders: clean, load, merge, publish and refresh results."""
