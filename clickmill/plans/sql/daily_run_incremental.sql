${daily_run_refresh}
