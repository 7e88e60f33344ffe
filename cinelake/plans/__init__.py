"""Logical plans: staging views, marts, checks, analytics and load jobs."""
