SELECT * FROM event_sides
