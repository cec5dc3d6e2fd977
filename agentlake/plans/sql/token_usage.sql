-- Token use per model and purpose.
SELECT model, purpose, count(*)::BIGINT AS calls, count(error)::BIGINT AS failed,
       count(total_tokens)::BIGINT AS with_usage,
       coalesce(sum(prompt_tokens), 0)::BIGINT AS prompt_tokens,
       coalesce(sum(completion_tokens), 0)::BIGINT AS completion_tokens,
       coalesce(sum(total_tokens), 0)::BIGINT AS total_tokens
FROM completions GROUP BY model, purpose
