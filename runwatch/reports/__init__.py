"""Reports on task history, the team mapping and notifier records. Reports do not write tables."""
