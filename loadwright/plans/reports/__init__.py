"""Business reports. Inputs are deduplicated by keeping the maximum row for each id."""
