"""Job orchestration: storage paths, processing periods, the run ledger, counters and job chains."""
