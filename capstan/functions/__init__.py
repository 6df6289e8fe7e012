"""Column expressions shared by the models: typing, salary rules, grains and version ids."""

from capstan.functions.history import row_changed, scd_id
from capstan.functions.salary import (
    clean_salary,
    experience_level,
    round_whole,
    salary_midpoint,
    salary_range,
    unrounded_midpoint,
)
from capstan.functions.text import description_preview
from capstan.functions.timestamps import micros_since_epoch, ntz_literal, parse_created, time_grain, to_day

__all__ = [
    "clean_salary",
    "description_preview",
    "experience_level",
    "micros_since_epoch",
    "ntz_literal",
    "parse_created",
    "round_whole",
    "row_changed",
    "salary_midpoint",
    "salary_range",
    "scd_id",
    "time_grain",
    "to_day",
    "unrounded_midpoint",
]
