"""Batch jobs that build and maintain the lakehouse layers."""
