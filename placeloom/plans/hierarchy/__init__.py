"""Build ranked countries, states, cities, streets, buildings, features and postcodes from the imported layers."""
