"""Market constants: default ticker lists, labels and search terms."""

# Tickers expected in the trade feed.
TRACKED_TICKERS = ("AAPL", "TSLA", "MSFT", "GOOGL", "AMZN", "NVDA", "SPY", "META")

# The market benchmark ticker, and the fallback ticker for news that matches no company.
MARKET_TICKER = "SPY"
GENERAL_TICKER = "GENERAL"

# Valid categorical values in cleaned trades and news.
ACTIONS = ("buy", "sell")
TRADER_TYPES = ("retail", "institutional", "algo")
ORDER_TYPES = ("market", "limit", "stop")
SENTIMENTS = ("positive", "negative", "neutral")

# News belongs to the AI sector if it has one of these tickers, or one of these terms in its headline.
AI_TICKERS = ("NVDA", "MSFT", "GOOGL", "AMZN", "META")
AI_TERMS = ("ai", "artificial intelligence", "openai", "anthropic")

# Brands whose mentions in AI-sector news are counted separately.
AI_BRANDS = ("anthropic", "openai", "nvidia", "chatgpt")

# An hour with more AI-sector articles than this is a major event.
AI_EVENT_THRESHOLD = 3

# Default headline keywords per ticker. Order matters: an article is assigned to the first matching ticker.
DEFAULT_KEYWORDS = {
    "AAPL": ("apple", "iphone", "ipad", "mac", "tim cook"),
    "TSLA": ("tesla", "elon musk", "electric vehicle", "ev"),
    "MSFT": ("microsoft", "azure", "openai", "copilot", "bing"),
    "GOOGL": ("google", "alphabet", "gemini", "deepmind", "waymo"),
    "AMZN": ("amazon", "aws", "bezos", "prime"),
    "NVDA": ("nvidia", "jensen huang", "gpu", "cuda", "chips"),
    "SPY": ("s&p", "federal reserve", "fed", "inflation", "interest rate", "market"),
    "META": ("meta", "facebook", "instagram", "whatsapp", "zuckerberg", "llama"),
}

EXCHANGE_ZONE = "America/New_York"
