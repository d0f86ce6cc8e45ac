"""Lifetime cardiometabolic features per subject: obesity, kidney disease, lipids and drugs."""
