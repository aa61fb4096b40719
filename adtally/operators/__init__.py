"""DataFrame operators shared across jobs. None of them collects an unbounded group into a single task."""
