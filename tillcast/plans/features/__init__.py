"""Jobs that build and maintain the hourly tables used for model training."""
