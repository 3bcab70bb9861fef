"""Analyses of ticket histories, workloads, requesters, tags and links between tickets."""
