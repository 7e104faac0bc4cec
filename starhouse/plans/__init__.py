"""Load plans: the jobs that set up, load, refresh and publish a warehouse."""
