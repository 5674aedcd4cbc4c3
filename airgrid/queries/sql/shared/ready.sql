-- The feed rows that an import of all feeds takes.
FROM {pending} WHERE state = 'ready'
