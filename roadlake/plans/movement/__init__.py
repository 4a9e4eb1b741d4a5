"""Trip, track and fleet utilization queries."""
