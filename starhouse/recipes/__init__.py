"""Example jobs that each apply one building block from the loads and reports to the source tables.

They answer simple questions about a source export and show how to use each building block in your own jobs.
"""
