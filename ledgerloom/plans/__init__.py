"""Entry points that orchestrate multiple jobs: the daily batch, the streaming consumer and the end-to-end pipeline."""
