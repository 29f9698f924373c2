"""DataFrame-to-DataFrame operators: rollups, directory, exclusions, rankings,
benchmarks, risk, time series, search, quality checks and analytics."""
