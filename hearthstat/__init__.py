"""Regional birth statistics on Spark: tidy reports, panels, data marts, models and model explanations."""
