"""Vehicle movement queries for the fleet."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from roadlake.analytics import common_routes, encounters, fleet, tracks, trips
from roadlake.feeds import GPS, VEHICLE
from roadlake.sources.datasets import read_table


def trip_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each device's trips, with duration and distance."""
    return trips.trips(read_table(spark, data_dir, VEHICLE.table))


def stop_detection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect periods in which a vehicle was stationary for at least two minutes."""
    return trips.stops(read_table(spark, data_dir, VEHICLE.table))


def origin_destination_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count trips by origin and destination area."""
    return trips.origins_and_destinations(read_table(spark, data_dir, VEHICLE.table))


def track_simplify(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simplify each trip's track while preserving its shape, for maps and long-term storage."""
    return trips.simplify(read_table(spark, data_dir, VEHICLE.table))


def track_resample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample positions to one-minute intervals so devices can be compared at the same timestamps."""
    return tracks.resample(read_table(spark, data_dir, VEHICLE.table))


def gps_speed_smoothing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each GPS speed with its Kalman-filtered value."""
    return tracks.smooth_speed(read_table(spark, data_dir, GPS.table))


def device_daily_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily mileage and driving time per device."""
    return fleet.daily_usage(read_table(spark, data_dir, VEHICLE.table))


def fleet_mix_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up device counts and speeds by fuel, make and model, with subtotals."""
    return fleet.mix(read_table(spark, data_dir, VEHICLE.table))


def vehicle_encounters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of vehicles that were within 250 m and 30 seconds of each other."""
    return encounters.encounters(read_table(spark, data_dir, VEHICLE.table))


def convoy_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group devices that travel together, linked directly or transitively."""
    return encounters.convoys(read_table(spark, data_dir, VEHICLE.table))


def common_route_discovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find routes shared by multiple trips, each with a representative track."""
    return common_routes.common_routes(read_table(spark, data_dir, VEHICLE.table))


def trip_route_assignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each trip to the discovered route it follows."""
    return common_routes.trip_routes(read_table(spark, data_dir, VEHICLE.table))
