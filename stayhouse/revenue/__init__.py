"""Reports on the hotel group's own sales, costs and bookings."""
