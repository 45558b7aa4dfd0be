"""Auditing and cleaning of the eight source tables, individually or in one restartable run."""
