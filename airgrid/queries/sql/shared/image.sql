-- An image address as it is published.
CASE WHEN @ = '' OR lower(@) LIKE 'http://%' OR lower(@) LIKE 'https://%' THEN @
     ELSE 'https://img.example.test/' || ltrim(@, '/') END
