"""The jobs: ingest, daily loads, replays, re-runs, audits and reports."""
