"""Reports and derived tables covering the fleet, the road network and data quality."""
