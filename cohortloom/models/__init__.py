"""Cohort models: BMI trajectories, diabetes risk and hazard, and term suggestions."""
