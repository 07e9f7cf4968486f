"""Pure functions that transform raw tables into staging tables and analytics marts."""
