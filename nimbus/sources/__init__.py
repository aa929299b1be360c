"""Reading and writing the warehouse's tables, landed raw files, exports and run records."""
