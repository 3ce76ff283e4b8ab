"""Set-based operators over the calendar, the two load logs and the landed pulls."""
