"""Default business dates for the jobs. Results never depend on the system clock, so runs are reproducible."""

REPORT_YEAR = 2024
CLOSE_OF_BOOKS = "2025-01-01"
LOAD_DAY = "2025-01-02"
SWEEP_DAY = "2025-01-15"
CORRECTION_DAY = "2025-02-01"
BILLING_DAYS = ("2025-01-15", "2025-02-01", "2025-03-01")
LOGS_START = "2025-03-20"
END_OF_QUARTER = "2025-04-01"
