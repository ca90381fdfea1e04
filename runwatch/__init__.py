"""Failure alerts, completion notices and reliability reports from a log of task runs."""
