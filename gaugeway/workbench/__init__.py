"""Ad hoc SQL over the library's tables, in batch mode or on the sensor readings stream."""
