"""Models trained on the order history: demand, routing, load shapes and overload risk."""
