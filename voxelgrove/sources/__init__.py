"""Readers and writers: record files, tables, reports and restartable stores."""
