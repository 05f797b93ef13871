"""The yearly canton population table, built from the statistics office's sheets."""
