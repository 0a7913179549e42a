"""Query plans composed from the normalised tables: audience questions, reports and jobs."""
