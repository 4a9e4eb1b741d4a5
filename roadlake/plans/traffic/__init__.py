"""Traffic, road network and weather queries."""
