"""Column expressions: names, dates, numbers, calendars and weather labels."""
