"""Business reports on the marts and on valid orders: audience, revenue, products and linked accounts."""
