"""Jobs that compose operators and write their results: the reconciliation run,
posting and merging the feed, CSV exchange, and one entry point per dataset in
``payrecon.plans.jobs``."""
