"""Table readers, the landing area and raw log, and the shared work folder."""
