"""Published data marts, KPI tables and the calendar dimension."""
