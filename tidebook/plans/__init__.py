"""Batch jobs: load, model build, weekly refresh (load and build), backfill and reporting."""
