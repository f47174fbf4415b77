"""Multi-step batch jobs that load, repair, export or report on data and persist their output."""
