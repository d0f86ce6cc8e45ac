"""Cohort selection: visit cohorts, inclusion criteria, samples, controls and feasibility counts."""
