"""Queries over hub datasets: validation, image conversion, preparation and export."""
