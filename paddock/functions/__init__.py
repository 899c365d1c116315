"""Column expressions shared by the jobs: name keys, full names, times, integer averages."""

from paddock.functions.names import full_name, is_blank, is_team_placeholder, name_key, replace_text
from paddock.functions.numbers import int_avg, int_avg_of
from paddock.functions.times import lap_time_ms, is_valid_start_time

__all__ = ["full_name", "is_blank", "is_team_placeholder", "name_key", "replace_text", "int_avg", "int_avg_of", "lap_time_ms", "is_valid_start_time"]
