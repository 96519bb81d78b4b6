"""Analytics over cleaned events and dimensions."""
