"""Multi-step jobs, and every query as a function of a folder of log tables."""
