"""Report, statement and analytics plans over the journal, and runnable jobs."""
