"""Entity resolution for products across shops and renames."""
