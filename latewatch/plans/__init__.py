"""Batch jobs that build and maintain the warehouse: ingest, marts, checks, snapshots and refreshes."""
