"""Where ledger data comes from and goes: tables, landed files, CSV and ZIP
readers, balance responses and the month-partitioned ledger store."""
