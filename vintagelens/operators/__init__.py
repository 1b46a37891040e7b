"""DataFrame-to-DataFrame operators over version logs and revision tables."""
