"""Reporting, quality, equipment and forecasting jobs built from the operators."""
